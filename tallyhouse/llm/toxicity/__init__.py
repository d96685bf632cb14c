"""Document toxicity scoring and toxic sentence detection."""
