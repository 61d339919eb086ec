"""Tree models that predict the profit or sales of an order line."""
