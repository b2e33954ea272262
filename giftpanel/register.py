"""Constants for the contribution register and the population series."""

from datetime import date
from decimal import Decimal

# The register starts in 2004. AS_OF is the default extract date for jobs.
FIRST_YEAR = 2004
AS_OF = date(2019, 11, 20)

# Label of the total across all provinces in the population series.
NATIONAL_TOTAL = "Canada"

# Maps province and territory names in the population series to postal abbreviations.
PROVINCE_CODES = {
    "Alberta": "ab",
    "British Columbia": "bc",
    "Manitoba": "mb",
    "New Brunswick": "nb",
    "Newfoundland and Labrador": "nl",
    "Northwest Territories": "nt",
    "Northwest Territories including Nunavut": "nt",
    "Nova Scotia": "ns",
    "Nunavut": "nu",
    "Ontario": "on",
    "Prince Edward Island": "pe",
    "Quebec": "qc",
    "Saskatchewan": "sk",
    "Yukon": "yt",
}

# Required columns for each type of CSV file, mapped to their source headers.
CONTRIBUTION_HEADERS = {
    "received_date": "Contribution Received date",
    "fiscal_date": "Fiscal/Election date",
    "contributor_province": "Contributor Province",
    "electoral_district": "Electoral District",
    "recipient_party": "Political Party of Recipient",
    "monetary_amount": "Monetary amount",
}
ESTIMATE_HEADERS = {"ref_date": "REF_DATE", "geo": "GEO", "estimate": "VALUE"}

# The archive member that contains the series in a population download.
ESTIMATES_MEMBER = "estimates.csv"

# Contribution limit per contributor, party and calendar year.
YEARLY_LIMIT = Decimal("1500.00")
