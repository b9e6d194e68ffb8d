"""Detection rules that flag suspicious transactions, cards and merchants."""
