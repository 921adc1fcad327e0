"""Command-line interface with one subcommand per job. The target warehouse is identified by its root directory."""
