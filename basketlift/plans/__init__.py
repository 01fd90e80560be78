"""Jobs that connect stages to source tables and store, publish and restate their results by week."""
