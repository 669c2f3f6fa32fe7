"""The analytical data mart, the four fraud rules and the fraud report built from them."""
