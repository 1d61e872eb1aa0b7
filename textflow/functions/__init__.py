"""Column functions: envelope decoding, shaping and encoding, lake record format, text helpers."""
