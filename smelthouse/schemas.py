"""Table names and schemas for the bronze, silver and gold layers. All columns are nullable; keys are not enforced."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

# The six source feeds, in load order. Each maps to one bronze and one silver table of the same name.
FEEDS = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"

LOAD_TIME_COLUMN = "dwh_create_date"


def table_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _to_silver_schema(
    base_schema: StructType, **type_overrides: DataType
) -> StructType:
    columns = {field.name: field.dataType for field in base_schema}
    return table_schema(**{**columns, **type_overrides, LOAD_TIME_COLUMN: TIMESTAMP})


def _schema_with_comments(**columns: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type, metadata={"comment": comment})
            for name, (data_type, comment) in columns.items()
        ]
    )


BRONZE_SCHEMAS = {
    CUSTOMERS: table_schema(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: table_schema(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: table_schema(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: table_schema(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: table_schema(cid=TEXT, cntry=TEXT),
    CATEGORIES: table_schema(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

SILVER_SCHEMAS = {
    CUSTOMERS: _to_silver_schema(BRONZE_SCHEMAS[CUSTOMERS]),
    PRODUCTS: _to_silver_schema(
        table_schema(
            prd_id=BIGINT,
            cat_id=TEXT,
            prd_key=TEXT,
            prd_nm=TEXT,
            prd_cost=INT,
            prd_line=TEXT,
            prd_start_dt=DATE,
            prd_end_dt=DATE,
        )
    ),
    SALES: _to_silver_schema(
        BRONZE_SCHEMAS[SALES], sls_order_dt=DATE, sls_ship_dt=DATE, sls_due_dt=DATE
    ),
    DEMOGRAPHICS: _to_silver_schema(BRONZE_SCHEMAS[DEMOGRAPHICS]),
    LOCATIONS: _to_silver_schema(BRONZE_SCHEMAS[LOCATIONS]),
    CATEGORIES: _to_silver_schema(BRONZE_SCHEMAS[CATEGORIES]),
}

GOLD_SCHEMAS = {
    DIM_CUSTOMERS: _schema_with_comments(
        customer_key=(
            BIGINT,
            "Row number 1..N in customer id order; a full refresh assigns it anew.",
        ),
        customer_id=(BIGINT, "The id that the CRM and its order lines use."),
        customer_number=(TEXT, "The number under which the ERP knows this customer."),
        first_name=(TEXT, "Given name on the newest CRM record, trimmed."),
        last_name=(TEXT, "Surname on the newest CRM record, trimmed."),
        country=(
            TEXT,
            "From the ERP: n/a if sent blank, null if the ERP has no location.",
        ),
        marital_status=(TEXT, "Married, Single or n/a, from the CRM."),
        gender=(
            TEXT,
            "Female, Male or n/a; the ERP is consulted only where the CRM does not know.",
        ),
        birthdate=(DATE, "From the ERP; null if missing or later than the load."),
        create_date=(DATE, "Day on which the newest CRM record was made."),
    ),
    DIM_PRODUCTS: _schema_with_comments(
        product_key=(
            BIGINT,
            "Row number 1..N by start date and number; a full refresh assigns it anew.",
        ),
        product_id=(BIGINT, "CRM id of the product's current version."),
        product_number=(
            TEXT,
            "What order lines call the product: its CRM key without the category code.",
        ),
        product_name=(TEXT, "Name of the current version, as sent."),
        category_id=(
            TEXT,
            "Category code cut from the CRM key, spelled the ERP's way.",
        ),
        category=(
            TEXT,
            "Upper level of the ERP's product hierarchy; null for an unlisted code.",
        ),
        subcategory=(
            TEXT,
            "Lower level of the ERP's product hierarchy; null for an unlisted code.",
        ),
        maintenance=(
            TEXT,
            "Whether goods of this subcategory need servicing, as the ERP spells it.",
        ),
        product_cost=(
            INT,
            "Unit cost of the current version in whole money units; 0 if not sent.",
        ),
        product_line=(TEXT, "Mountain, Road, Touring, Other Sales or n/a."),
        start_date=(DATE, "First day of the current version."),
    ),
    FACT_SALES: _schema_with_comments(
        order_number=(
            TEXT,
            "The order that this line belongs to; shared by all its lines.",
        ),
        product_key=(
            BIGINT,
            "Points to dim_products; null if no current product has the line's number.",
        ),
        customer_key=(
            BIGINT,
            "Points to dim_customers; null if the buyer is missing or unknown.",
        ),
        order_date=(DATE, "Day of ordering; null if the source value was unreadable."),
        shipping_date=(
            DATE,
            "Day on which the goods left; null if the source value was unreadable.",
        ),
        due_date=(
            DATE,
            "Last day for payment; null if the source value was unreadable.",
        ),
        sales_amount=(INT, "Revenue of the line in whole money units, after repair."),
        quantity=(INT, "Units on the line, as sent."),
        price=(INT, "Price of one unit in whole money units, after repair."),
    ),
}
