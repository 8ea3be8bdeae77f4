"""Business rules shared by every layer, report and stream."""

from dataclasses import dataclass

# Supported building meter types. All of them report in kWh.
METER_TYPES = (
    "electricity",
    "gas",
    "hotwater",
    "chilledwater",
    "steam",
    "water",
    "irrigation",
    "solar",
)
ELECTRICITY = "electricity"
STEAM = "steam"

# The building systems that maintenance tickets are filed under.
TICKET_CATEGORIES = ("HVAC", "Electrical", "Envelope", "Lighting", "Plumbing")

# Valid ticket statuses and priorities.
TICKET_STATUSES = ("Open", "In Progress", "Closed")
TICKET_PRIORITIES = ("Low", "Medium", "High", "Critical")
URGENT_PRIORITIES = ("High", "Critical")

# Maximum number of days a critical HVAC ticket should stay open.
CRITICAL_HVAC_DAYS = 30

# Acceptable supply voltage range (inclusive); 230 V is nominal.
VOLTAGE_BAND = (220.0, 240.0)

# Daily household consumption above this threshold counts as high usage.
HIGH_USAGE_KWH = 30.0

# Used to annualize daily energy use intensity; leap years also use 365.
DAYS_PER_YEAR = 365


@dataclass(frozen=True)
class Rules:
    """Tariff and hour settings used to publish a layer. Hour ranges are inclusive."""

    tariff_eur_per_kwh: float = 0.18
    peak_first_hour: int = 6
    peak_last_hour: int = 21
    business_first_hour: int = 8
    business_last_hour: int = 17

    def __post_init__(self) -> None:
        if not 0 <= self.tariff_eur_per_kwh < float("inf"):
            raise ValueError("The tariff must be a finite number that is not negative")
        if not 0 <= self.peak_first_hour <= self.peak_last_hour <= 23:
            raise ValueError("Peak hours must be an ascending range within 0 to 23")
        if not 0 <= self.business_first_hour <= self.business_last_hour <= 23:
            raise ValueError("Business hours must be an ascending range within 0 to 23")


DEFAULT_RULES = Rules()
