"""Streaming: checkpointed capped replay, per-batch handlers and Structured Streaming jobs."""
