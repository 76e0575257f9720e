"""Run plans: the lazy stage graph, the named queries and the whole jobs."""
