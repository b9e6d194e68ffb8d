"""Business reports on cards, customers, merchants and fraud."""
