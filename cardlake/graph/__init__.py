"""Graph analytics over cards, clients and merchants."""
