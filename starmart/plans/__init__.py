"""The retail warehouse composed from the operators.

* :mod:`~starmart.plans.warehouse` - staging models, dimensions and the order fact.
* :mod:`~starmart.plans.models` - jobs that build and store those models.
* :mod:`~starmart.plans.customers` - the customer history and its views.
* :mod:`~starmart.plans.checks` - the 60 checks and the data-quality jobs.
* :mod:`~starmart.plans.build` - the gated build from sources to a published star.
* :mod:`~starmart.plans.order_loads`, :mod:`~starmart.plans.vault_loads` - loading patterns.
* :mod:`~starmart.plans.vault_mart` - a Data Vault of the sales and the mart on top of it.
* :mod:`~starmart.plans.profiling`, :mod:`~starmart.plans.identities` - source profiles, persons behind accounts.
* :mod:`~starmart.plans.planning` - demand forecast.
* :mod:`~starmart.plans.process_facts` - snapshots, payment and page-view facts.
* :mod:`~starmart.plans.reports` - analytical queries.
* :mod:`~starmart.plans.sample` - seeded sample data.
"""
