"""Fitted models. Each is a frozen dataclass that can be saved and loaded as JSON."""
