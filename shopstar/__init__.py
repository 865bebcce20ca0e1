"""Shop reporting on Spark: raw extraction, staging and a star schema.

The package copies an online shop's operational tables into typed raw
tables, checks their constraints, flattens entity-attribute-value rows, and
builds customer, product and category dimensions, order and order-line facts
and a product-category bridge, plus reports over them.
"""

__version__ = "0.1.0"
