"""Graph analytics and entity resolution for accounts, customers and merchants."""
