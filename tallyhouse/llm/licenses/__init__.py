"""Detection of licence texts and notices using only built-in DataFrame functions."""
