"""Keeping the attribution tables current from a streaming CRM log."""

from mixlens.streaming.incremental import (
    IncrementalAttribution,
    TouchCountsStream,
    run_to_completion,
)

__all__ = ["IncrementalAttribution", "TouchCountsStream", "run_to_completion"]
