"""Prepare text for language model training: clean, score, deduplicate, mix and shard a corpus."""
