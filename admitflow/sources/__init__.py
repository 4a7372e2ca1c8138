"""Sources and sinks: warehouse tables, CSV extract files and JDBC targets."""
