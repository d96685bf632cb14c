"""SentencePiece encoding and decoding with a weighted finite-state transducer."""
