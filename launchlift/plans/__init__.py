"""End-to-end plans: fact build, activations, counterfactuals and the report."""
