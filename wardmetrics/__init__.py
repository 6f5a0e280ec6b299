"""Hospital activity, readmission, occupancy and comorbidity indicators on Apache Spark."""

from wardmetrics.session import build_session
from wardmetrics.sources.tables import HospitalData

__all__ = ["HospitalData", "build_session"]
