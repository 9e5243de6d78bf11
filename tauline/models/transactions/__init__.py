"""Transaction amount and fraud risk models, with tools to evaluate and explain them."""
