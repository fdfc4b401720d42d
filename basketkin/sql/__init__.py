"""Stage 3 as standalone Spark SQL scripts. They need no Python; `scripts` is only a runner."""
