"""PySpark jobs for a bank's card data warehouse and fraud report."""
