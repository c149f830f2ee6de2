"""File and folder names for batch job inputs and outputs."""

# Raw inputs. Each is a CSV file or a folder of CSV files.
RAW_CUSTOMERS = "customers.csv"
RAW_ORDERS = "orders.csv"
RAW_PRODUCTS = "products.csv"

# Outputs in the clean folder.
CLEAN_CUSTOMERS = "customers_clean"
CLEAN_ORDERS = "orders_clean"
UNPARSEABLE_DATES = "unreadable_dates"
REJECTED_FILES = "rejected_files"

# Outputs in the repair job's folder.
REPAIRED_ORDERS = "orders_repaired"
REPLACEMENTS = "replacements"

# Subfolders of the full refresh root.
RAW_FOLDER = "raw"
CLEAN_FOLDER = "clean"
REPORT_FOLDER = "reports"
PROGRESS_FOLDER = "progress"
