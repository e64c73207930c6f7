"""Order lines, the product catalogue and the sales reports built from them."""
