"""Data sources and sinks: landing zone files, warehouse tables and exports."""
