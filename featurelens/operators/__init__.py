"""DataFrame-to-DataFrame operators: profiling, preparation, scoring, consensus and views."""
