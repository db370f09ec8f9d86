"""Models trained on the archive and the lake. Predictive models are evaluated on later, held-out data."""
