"""Models trained on the sales history. Predictive models are evaluated on a held-out period."""
