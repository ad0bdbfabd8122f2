"""Column functions: payload decoding and fingerprints, timing, headers."""
