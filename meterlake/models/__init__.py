"""Machine learning jobs. Each stores its model or results along with an evaluation report."""
