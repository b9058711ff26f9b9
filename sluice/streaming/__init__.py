"""Structured Streaming forms of the jobs. Each reads new landing files or topic messages
incrementally, keeps its state in the checkpoint, and resumes after a restart without
loss or double counting."""
