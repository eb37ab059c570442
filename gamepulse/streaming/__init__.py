"""Streaming versions of the marts, kept current as input files arrive."""
