"""Labels and thresholds that drive the maintenance logic.

Labels are compared as exact text: a lower-case, padded or decomposed-accent
variant is a different value and falls into the default branch.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Work-order status meaning "completed".
STATUS_COMPLETED = "Terminé"
# Work-order status meaning "cancelled"; a cancelled order is never open.
STATUS_CANCELLED = "Annulé"

# Work-order types that the preventive/corrective KPIs compare.
TYPE_PREVENTIVE = "Maintenance préventive"
TYPE_CORRECTIVE = "Maintenance corrective"

# Criticality labels and their scores; anything else (or NULL) scores 1.
CRITICALITY_SCORES = (("Critique", 3), ("Important", 2))
CRITICALITY_DEFAULT_SCORE = 1
# The criticality labels that get their own column in the cost pivot.
CRITICALITY_LABELS = ("Critique", "Important", "Standard")

# Priority labels and their scores; anything else (or NULL) scores 1.
PRIORITY_SCORES = (("Très urgent", 4), ("Urgent", 3), ("Normal", 2))
PRIORITY_DEFAULT_SCORE = 1

# The labels of each column, as they should be written.
LABELS = {
    "equipments": {
        "criticality": ("Critique", "Important", "Standard"),
        "status": ("En service", "En maintenance", "Arrêté", "Hors service"),
    },
    "work_orders": {
        "work_order_type": (
            "Maintenance préventive",
            "Maintenance corrective",
            "Inspection",
            "Amélioration",
            "Maintenance conditionnelle",
        ),
        "status": ("Terminé", "En cours", "Planifié", "Annulé"),
        "priority": ("Très urgent", "Urgent", "Normal", "Faible"),
    },
    "interventions": {
        "intervention_type": (
            "Réparation",
            "Remplacement de pièce",
            "Réglage",
            "Contrôle",
            "Graissage",
            "Diagnostic",
            "Nettoyage",
            "Soudure",
        ),
    },
}

# Hours that a technician can work in a week.
WEEKLY_CAPACITY_HOURS = 35

# Age bands in years: (exclusive upper bound, label); the last label catches the rest.
AGE_BANDS = ((2, "Neuf"), (5, "Récent"), (10, "Mature"))
AGE_BAND_LAST = "Ancien"

# Total-cost bands in euros: (exclusive upper bound, label).
COST_BANDS = ((100, "Faible"), (300, "Moyen"))
COST_BAND_LAST = "Elevé"

# Duration bands in hours: (exclusive upper bound, label).
DURATION_BANDS = ((2, "Courte"), (6, "Moyenne"))
DURATION_BAND_LAST = "Longue"

# Days in a year used for equipment age.
DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class ReportingPeriod:
    """The period a reporting run describes.

    ``as_of`` is the run date used for ages and backlogs. ``start`` and ``end``
    bound availability and model windows. The defaults describe the first
    half of 2025, the last complete period of the shipped history; production
    runs pass their own dates.
    """

    as_of: _dt.date = _dt.date(2025, 7, 1)
    start: _dt.date = _dt.date(2025, 1, 1)
    end: _dt.date = _dt.date(2025, 7, 1)


DEFAULT_PERIOD = ReportingPeriod()


@dataclass(frozen=True)
class ModelWindows:
    """Training and scoring cut dates for the forward-looking models."""

    train_until: _dt.date = _dt.date(2025, 1, 1)
    score_until: _dt.date = _dt.date(2025, 4, 1)
    label_months: int = 3


DEFAULT_MODEL_WINDOWS = ModelWindows()
