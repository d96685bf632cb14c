"""Jobs for the three nightly tables (summary, history, notifications) and their orchestration."""
