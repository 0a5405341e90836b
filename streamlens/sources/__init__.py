"""Inputs and outputs: record topics, text files, result topics and record sinks."""
