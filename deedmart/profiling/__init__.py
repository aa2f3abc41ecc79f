"""Read-only data profiling for export files, staged rows and warehouse tables."""
