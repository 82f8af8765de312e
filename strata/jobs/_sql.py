"""SQL building blocks stating the cleaning rules over the raw tables.

They are written for DuckDB and let tests check the Spark jobs against an
independent engine. Every NULL ordering is spelled out and every tie is broken
by content, matching the Spark jobs' deterministic choices.
"""

from __future__ import annotations

from strata.functions.codes import (COUNTRY_CODES, CRM_GENDER_CODES, ERP_GENDER_CODES, MARITAL_CODES,
                                    PRODUCT_LINE_CODES)


def iso_date(x: str) -> str:
    """yyyy-MM-dd text, outer spaces ignored, optional time suffix."""
    t = f"trim({x}, ' ')"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
            f"( [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?') "
            f"THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END)")


def compact_date(x: str) -> str:
    """yyyyMMdd text, trailing spaces ignored."""
    t = f"rtrim({x}, ' ')"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END)")


def decode(x: str, mapping: dict[str, str]) -> str:
    branches = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE upper(trim({x}, ' ')) {branches} ELSE 'n/a' END)"


MARITAL = MARITAL_CODES
CRM_GENDER = CRM_GENDER_CODES
ERP_GENDER = ERP_GENDER_CODES
PRODUCT_LINE = PRODUCT_LINE_CODES
COUNTRY = COUNTRY_CODES

CATEGORY_ID = "replace(substr(prd_key, 1, 5), '-', '_')"
PRODUCT_NUMBER = "substr(prd_key, 7)"

SALES_BAD = ("(sls_sales IS NULL OR sls_sales <= 0 OR "
             "CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT))")
REPAIRED_SALES = (f"(CASE WHEN {SALES_BAD} THEN TRY_CAST(CAST(sls_quantity AS BIGINT) * "
                  f"abs(CAST(sls_price AS BIGINT)) AS INTEGER) ELSE sls_sales END)")
DERIVED_PRICE = ("(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN TRY_CAST(CASE WHEN sls_quantity <> 0 THEN "
                 "sign(CAST(sls_sales AS BIGINT)) * sign(CAST(sls_quantity AS BIGINT)) * "
                 "(abs(CAST(sls_sales AS BIGINT)) // abs(CAST(sls_quantity AS BIGINT))) END AS INTEGER) "
                 "ELSE sls_price END)")

CUSTOMER_TIEBREAK = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"))

LATEST_CUSTOMERS = f"""latest_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cst_id
      ORDER BY {iso_date('cst_create_date')} DESC NULLS LAST, {CUSTOMER_TIEBREAK}) AS rn
    FROM crm_cust_info) WHERE rn = 1)"""

SILVER_CUSTOMERS = f"""{LATEST_CUSTOMERS},
silver_customers AS (
  SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
         {decode('cst_marital_status', MARITAL)} AS cst_marital_status,
         {decode('cst_gndr', CRM_GENDER)} AS cst_gndr,
         {iso_date('cst_create_date')} AS cst_create_date
  FROM latest_customers WHERE cst_id IS NOT NULL)"""

PRODUCT_VERSION_ORDER = (f"{iso_date('prd_start_date')} ASC NULLS FIRST, prd_id ASC NULLS FIRST, "
                         "prd_name ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST, "
                         "prd_start_date ASC NULLS FIRST, prd_end_date ASC NULLS FIRST")

REBUILT_END = (f"CAST(lead({iso_date('prd_start_date')}) OVER (PARTITION BY prd_key ORDER BY "
               f"{PRODUCT_VERSION_ORDER}) - 1 AS DATE)")

SILVER_PRODUCTS = f"""silver_products AS (
  SELECT prd_id, {CATEGORY_ID} AS cat_id, {PRODUCT_NUMBER} AS prd_key, prd_name,
         coalesce(prd_cost, 0) AS prd_cost, {decode('prd_line', PRODUCT_LINE)} AS prd_line,
         {iso_date('prd_start_date')} AS prd_start_date,
         {REBUILT_END} AS prd_end_date
  FROM crm_prd_info)"""

SILVER_SALES = f"""silver_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
         {compact_date('sls_order_dt')} AS sls_order_dt,
         {compact_date('sls_ship_dt')} AS sls_ship_dt,
         {compact_date('sls_due_dt')} AS sls_due_dt,
         {REPAIRED_SALES} AS sls_sales, sls_quantity, {DERIVED_PRICE} AS sls_price
  FROM crm_sales_details)"""

SILVER_DEMOGRAPHICS = f"""silver_demographics AS (
  SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
         CASE WHEN bdate <= current_date THEN bdate END AS bdate,
         {decode('gen', ERP_GENDER)} AS gen
  FROM erp_cust_az12)"""

SILVER_LOCATIONS = f"""silver_locations AS (
  SELECT cid, {decode('cntry', COUNTRY)} AS cntry FROM erp_loc_a101)"""

SILVER_CATEGORIES = """silver_categories AS (SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2)"""

DIM_CUSTOMERS = f"""{SILVER_CUSTOMERS},
{SILVER_DEMOGRAPHICS},
{SILVER_LOCATIONS},
dim_customers AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, c.cst_marital_status AS marital_status, c.cst_gndr AS gender,
         c.cst_create_date AS create_date, d.bdate AS birth_date, d.gen AS gender_erp, l.cntry AS country
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON d.cid = c.cst_key
  LEFT JOIN silver_locations l ON l.cid = c.cst_key)"""

PRODUCT_KEY_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in (
    "start_date", "product_id", "subcategory", "product_number", "product_name", "category_id", "category",
    "maintenance", "product_cost", "product_line"))

DIM_PRODUCTS = f"""{SILVER_PRODUCTS},
current_products AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_name AS product_name,
         p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
         p.prd_cost AS product_cost, p.prd_line AS product_line, p.prd_start_date AS start_date
  FROM silver_products p LEFT JOIN erp_px_cat_g1v2 c ON c.id = p.cat_id
  WHERE p.prd_end_date IS NULL),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY {PRODUCT_KEY_ORDER}) AS BIGINT) AS product_key, *
  FROM current_products)"""

FACT_SALES = f"""{DIM_PRODUCTS},
{DIM_CUSTOMERS},
{SILVER_SALES},
fact_sales AS (
  SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_id, s.sls_order_dt AS order_date,
         s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
         s.sls_quantity AS quantity, s.sls_price AS price
  FROM silver_sales s
  LEFT JOIN dim_products p ON p.product_number = s.sls_prd_key
  LEFT JOIN (SELECT customer_id FROM dim_customers) c ON c.customer_id = s.sls_cust_id)"""


def with_(*ctes: str) -> str:
    """A WITH clause from CTE blocks, dropping blocks repeated verbatim."""
    seen, parts = set(), []
    for block in ctes:
        for part in _split_blocks(block):
            if part not in seen:
                seen.add(part)
                parts.append(part)
    return "WITH " + ",\n".join(parts) + "\n"


def _split_blocks(block: str) -> list[str]:
    """Split a comma-joined list of ``name AS (...)`` blocks at top-level commas."""
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(block):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(block[start:i].strip())
            start = i + 1
    parts.append(block[start:].strip())
    return [p for p in parts if p]
