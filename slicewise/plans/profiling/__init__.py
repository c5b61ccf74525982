"""Throughput and bottleneck analysis of training jobs, based on logs and profiler traces."""
