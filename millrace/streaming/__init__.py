"""Structured Streaming building blocks: restartable sinks, query lifecycle management and stateful operators."""
