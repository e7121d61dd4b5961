"""Byte-level BPE tokenizers compiled to finite-state transducers, and operators that use them."""
