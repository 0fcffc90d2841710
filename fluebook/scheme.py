"""Years, sectors and legal constants of the emissions trading scheme."""

FIRST_YEAR = 2005
YEAR = 2025
PREVIOUS_YEAR = YEAR - 1

SCHEME_YEARS = range(FIRST_YEAR, YEAR + 1)
TRAJECTORY_YEARS = range(2013, YEAR + 1)
BASELINE_YEARS = range(2021, 2024)
ALLOCATION_YEARS = range(2021, YEAR + 1)
CHANGE_YEARS = (*BASELINE_YEARS, YEAR)

# Latest available year of each public statistics dataset.
GDP_YEAR = 2023
POPULATION_YEAR = 2024
INVENTORY_YEAR = 2023

# Sentinel value that the register uses for unreported amounts.
NOT_REPORTED = -1

# Activity codes by sector. Unlisted or null codes map to OTHER_SECTOR.
SECTOR_CODES = {
    "Power & heat": (1, 20),
    "Refineries & coke": (2, 3, 21, 22),
    "Iron, steel & metals": (4, 5, 23, 24, 25, 26, 27, 28),
    "Cement & lime": (6, 29, 30),
    "Glass, ceramics & minerals": (7, 8, 31, 32, 33, 34),
    "Pulp & paper": (9, 35, 36),
    "Chemicals": (37, 38, 39, 40, 41, 42, 43, 44),
}
OTHER_SECTOR = "Other"
SECTORS = (*SECTOR_CODES, OTHER_SECTOR)
HARD_TO_ABATE_SECTORS = ("Cement & lime", "Iron, steel & metals", "Refineries & coke")

# Statutory share of current free allocation retained each year by the sectors under the
# Carbon Border Adjustment Mechanism (CBAM).
PHASEOUT_SECTORS = ("Cement & lime", "Iron, steel & metals", "Chemicals")
PHASEOUT_FACTORS = {
    2026: 0.975,
    2027: 0.95,
    2028: 0.90,
    2029: 0.775,
    2030: 0.515,
    2031: 0.39,
    2032: 0.265,
    2033: 0.14,
    2034: 0.0,
}

# Maps the statistical office's country codes to register codes where the two differ.
COUNTRY_TO_REGISTRY_CODE = {"EL": "GR", "UK": "GB"}
