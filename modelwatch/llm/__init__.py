"""Operations of a training-data pipeline: filtering, deduplication, tokenizing, packing and sharding of text."""
