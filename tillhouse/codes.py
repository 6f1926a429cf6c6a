"""Labels and code lists for the retail dataset."""

# Placeholders for a missing label, a missing survey response and a rolled-up column.
UNKNOWN = "(unknown)"
NOT_SURVEYED = "(not surveyed)"
ALL = "(all)"

# Slicer value that applies no filter.
NO_SELECTION = "All"

# Household spend trend from year 1 to year 2.
TRENDS = ("Growing", "Declining", "Flat", "New", "Lost", "Inactive")

# Promotion placement codes. These are categorical and have no ordering.
NOT_PROMOTED = "0"
DISPLAY_CODES = ("0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "A")
MAILER_CODES = ("0", "A", "C", "D", "F", "H", "J", "L", "P", "X", "Z")

# Brand types and direct-marketing campaign types.
NATIONAL_BRAND = "National"
PRIVATE_BRAND = "Private"
BRANDS = (NATIONAL_BRAND, PRIVATE_BRAND)
CAMPAIGN_TYPES = ("TypeA", "TypeB", "TypeC")

# Commodities that are recorded as sales but are not merchandise.
NON_MERCHANDISE = ("SUNDRY LEDGER",)

# Allowed values for each household survey attribute, with brackets in ascending order.
DEMOGRAPHIC_VALUES = {
    "age_desc": ("19-24", "25-34", "35-44", "45-54", "55-64", "65+"),
    "marital_status_code": ("A", "B", "U"),
    "income_desc": (
        "Under 15K",
        "15-24K",
        "25-34K",
        "35-49K",
        "50-74K",
        "75-99K",
        "100-124K",
        "125-149K",
        "150-174K",
        "175-199K",
        "200-249K",
        "250K+",
    ),
    "homeowner_desc": (
        "Homeowner",
        "Renter",
        "Probable Owner",
        "Probable Renter",
        "Unknown",
    ),
    "hh_comp_desc": (
        "Single Female",
        "Single Male",
        "1 Adult Kids",
        "2 Adults Kids",
        "2 Adults No Kids",
        "Unknown",
    ),
    "household_size_desc": ("1", "2", "3", "4", "5+"),
    "kid_category_desc": ("None/Unknown", "1", "2", "3+"),
}
DEMOGRAPHIC_COLUMNS = tuple(DEMOGRAPHIC_VALUES)
INCOME_BRACKETS = DEMOGRAPHIC_VALUES["income_desc"]
