"""Re-export the library's shared Bloom filter for the corpus operators."""

from barcast.operators.bloom import MAX_BLOCKS, BloomFilter

__all__ = ["MAX_BLOCKS", "BloomFilter"]
