"""strata: a layered CRM/ERP sales warehouse built on Spark DataFrames.

Raw feeds land in a bronze layer, are cleaned, deduplicated and versioned in a
silver layer, and are published as a gold star schema (customer and product
dimensions around a sales fact), with data-quality checks along the way.
"""

__version__ = "0.1.0"
