"""listkeeper: newsletter audience segmentation and mailing-list hygiene on Spark.

The library turns subscription tables, delivery-event logs and do-not-contact
lists into:

* append-only suppression ledgers (unsubscribed, hard-bounced, do-not-contact),
* audiences (subscribers, holders, beneficiaries, payers, members),
* a one-row-per-address segment table of newsletter and suppression flags,
* per-newsletter endpoint exports tagged with a batch id, and
* a job registry that gates and records the daily run.

Every transformation is a ``DataFrame -> DataFrame`` function; reads and
writes sit at the edges (``listkeeper.sources``, ``listkeeper.sinks``) and the
daily job is composed in ``listkeeper.plans``.
"""

from listkeeper.config import Banners, Codes, JobSettings, Newsletter, Products, RunContext

__all__ = ["Banners", "Codes", "JobSettings", "Newsletter", "Products", "RunContext"]
