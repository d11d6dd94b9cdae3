"""Parameters of one data request."""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import json
from decimal import Decimal

# How each list code type is looked up: code type -> vocabularies searched. These are
# the lookup rules of the data request; text compares ignoring case and trailing spaces.
DIAGNOSIS_RULES: dict[str, tuple[str, ...]] = {
    "ICD-10": ("ICD10", "ICD10CM"),
    "ICD-9": ("ICD9CM",),
}
LAB_RULES: dict[str, tuple[str, ...]] = {
    "LOINC": ("LOINC",),
    "CPT": ("CPT",),
}
TREATMENT_RULES: dict[str, tuple[str, ...]] = {
    "MS-DRG v35": ("DRG",),
    "ICD-10cm": ("ICD10CM",),
    "CPT4": ("CPT4",),
    "HCPC": ("HCPCS",),
    "ICD-9cm": ("ICD9CM", "ICD9Proc"),
}
# Treatment code type passed through without a vocabulary lookup (revenue codes).
PASS_THROUGH_TYPE = "RV"

# Visit concept codes accepted as inpatient, outpatient, emergency and emergency-to-inpatient.
VISIT_CODES: tuple[str, ...] = ("IP", "OP", "ER", "ERIP")
VISIT_DOMAIN = "visit"

# Which code list feeds which code set, and the rules it uses.
LIST_RULES: dict[str, str] = {
    "A": "diagnosis",   # index diagnoses
    "B": "treatment",   # treatments
    "C": "diagnosis",   # cancers
    "D": "diagnosis",   # complications
    "E": "lab",         # labs
}


@dataclasses.dataclass(frozen=True)
class StudyConfig:
    """Everything that parameterises a request; nothing disease- or site-specific is fixed.

    ``as_of`` is the date age is measured on; when None it is taken as today's date
    once, by :meth:`resolved`, so every extract of a run agrees.
    """

    care_site: str
    as_of: dt.date | None = None
    min_age: Decimal | int | float = 18
    relapse_keyword: str = "relapse"
    visit_codes: tuple[str, ...] = VISIT_CODES
    visit_domain: str = VISIT_DOMAIN
    diagnosis_rules: dict[str, tuple[str, ...]] = dataclasses.field(
        default_factory=lambda: dict(DIAGNOSIS_RULES))
    lab_rules: dict[str, tuple[str, ...]] = dataclasses.field(
        default_factory=lambda: dict(LAB_RULES))
    treatment_rules: dict[str, tuple[str, ...]] = dataclasses.field(
        default_factory=lambda: dict(TREATMENT_RULES))
    pass_through_type: str = PASS_THROUGH_TYPE
    list_ids: dict[str, str] = dataclasses.field(default_factory=lambda: {
        "index": "A", "treatment": "B", "cancer": "C", "complication": "D", "lab": "E"})
    on_bad_birth: str = "exclude"
    max_broadcast_rows: int = 1_000_000
    max_broadcast_bytes: int = 256 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.on_bad_birth not in ("exclude", "error"):
            raise ValueError("on_bad_birth must be 'exclude' or 'error'")
        if not isinstance(self.care_site, str):
            raise TypeError("care_site is a text label")

    def resolved(self) -> "StudyConfig":
        """This config with ``as_of`` fixed to today when it was left open."""
        if self.as_of is not None:
            return self
        return dataclasses.replace(self, as_of=dt.date.today())

    def fingerprint(self) -> str:
        """A digest of every parameter, used to tell one run's output from another's."""
        data = dataclasses.asdict(self.resolved())
        text = json.dumps(data, sort_keys=True, default=str)
        return hashlib.sha256(text.encode()).hexdigest()[:16]
