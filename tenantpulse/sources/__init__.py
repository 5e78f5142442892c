"""Readers, decoders and sinks for the platform's inputs and outputs."""
