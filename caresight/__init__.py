"""Hospital activity analytics on Spark.

The library turns a fact table of monthly hospital counts (admissions, inpatient
days, outpatient episodes, deaths) and its five dimensions (regions, hospitals,
diagnoses, patients, periods) into reports. Every report is a function from a
:class:`~caresight.model.Tables` bundle to a lazy DataFrame built from Spark's own
expressions, so the same code runs on a laptop and on a cluster.

Entry points:

* :func:`caresight.sources.load_tables` opens the six tables of a folder;
* :mod:`caresight.plans` holds the reports, :mod:`caresight.jobs` one ready job
  per report taking a session and a folder;
* :mod:`caresight.streaming` keeps reports current from arriving fact files;
* :mod:`caresight.batch` writes the whole report set from the command line.
"""

from caresight.model import Tables

__all__ = ["Tables"]
__version__ = "0.1.0"
