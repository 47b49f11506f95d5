"""Individual ingestion steps, each run in isolation over full tables to inspect its output."""
