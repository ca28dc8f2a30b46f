"""Multi-step jobs that load and maintain a warehouse. Each is safe to rerun if interrupted."""
