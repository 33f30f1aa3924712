"""A toxicity classifier trained with weak supervision."""
