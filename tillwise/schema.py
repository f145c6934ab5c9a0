"""Column names shared by the jobs.

The raw layer keeps the eight invoice-line fields as text under snake_case
names; landed CSV files name the same fields in their header row.
"""

INVOICE = "invoice"
STOCK_CODE = "stock_code"
DESCRIPTION = "description"
QUANTITY = "quantity"
INVOICE_DATE = "invoice_date"
PRICE = "price"
CUSTOMER_ID = "customer_id"
COUNTRY = "country"

RAW_COLUMNS = [INVOICE, STOCK_CODE, DESCRIPTION, QUANTITY, INVOICE_DATE, PRICE, CUSTOMER_ID, COUNTRY]

# Fields a line must carry to be kept by cleaning.
REQUIRED_COLUMNS = [INVOICE, STOCK_CODE, QUANTITY, PRICE]

# Header names used in landed CSV files, mapped to the raw-layer column each stands for.
CSV_HEADER_TO_COLUMN = {
    "Invoice": INVOICE,
    "StockCode": STOCK_CODE,
    "Description": DESCRIPTION,
    "Quantity": QUANTITY,
    "InvoiceDate": INVOICE_DATE,
    "Price": PRICE,
    "Customer ID": CUSTOMER_ID,
    "Country": COUNTRY,
}

# Derived columns the clean table appends, in order.
REFUND = "Refund"
TOTAL_AMOUNT = "TotalAmount"
YEAR = "Year"
MONTH = "Month"
DAY = "Day"
DAY_OF_WEEK = "DayOfWeek"
DATE = "Date"

# Names of the four production tables.
CLEAN_TABLE = "invoice_lines_clean"
DAILY_TABLE = "daily_sales_summary"
MONTHLY_TABLE = "monthly_sales_summary"
PAIRS_TABLE = "product_pair_summary"
PRODUCTION_TABLES = [CLEAN_TABLE, DAILY_TABLE, MONTHLY_TABLE, PAIRS_TABLE]

# Names of the four dashboard extracts, one per production table.
EXTRACT_NAMES = {
    CLEAN_TABLE: "Main Data",
    DAILY_TABLE: "Daily Summary",
    MONTHLY_TABLE: "Monthly Summary",
    PAIRS_TABLE: "Product Pairs",
}
