"""Lookup values of the business: branch codes, grade letters and fee tiers.

They are parameters of the cleaning functions; these are the defaults.
"""

from __future__ import annotations

# Branch codes as the exports write them, and the branch names shown in reports.
BRANCH_NAMES: dict[str, str] = {
    "168": "NF Halim",
    "192": "NF Condet",
    "219": "NF Tebet",
}

# Grade letters (4th grade of primary school up to the gap year) and their labels.
GRADE_LABELS: dict[str, str] = {
    "F": "4 SD",
    "G": "5 SD",
    "H": "6 SD",
    "I": "7 SMP",
    "J": "8 SMP",
    "K": "9 SMP",
    "L": "10 SMA",
    "M": "11 SMA",
    "N": "12 SMA",
    "O": "RONIN",
}

# Registration-form fee (rupiah) that marks a student category.
FEE_CATEGORIES: dict[int, str] = {
    50000: "Siswa Lama (Rp50k)",
    300000: "Siswa Baru (Rp300k)",
    200000: "Siswa NFIC (Rp200k)",
    0: "Lainnya / Gratis (Rp0)",
}

# Category of a fee that is a number but no known tier; the amount is appended.
OTHER_FEE_PREFIX = "Lainnya (Rp"
# Category of a fee that is missing or not a number.
UNKNOWN_FEE = "Lainnya"

# Payment status of a student row: a balance of at least zero is paid in full.
PAID = "Lunas"
INSTALMENT = "Angsuran"
