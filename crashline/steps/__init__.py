"""Individual load and reporting steps that can be run in isolation to inspect their output."""
