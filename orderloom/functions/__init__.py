"""Column expressions for text, money, timestamps and order documents."""
