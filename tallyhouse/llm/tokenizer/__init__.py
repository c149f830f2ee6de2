"""SentencePiece encoding and decoding with the Unigram model."""
