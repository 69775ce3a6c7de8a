"""Business reports on accounts, cards, customers and payment volumes."""
