"""Readers and writers. All reads use an explicit schema."""
