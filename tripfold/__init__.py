"""tripfold: Spark jobs for messy, append-only travel booking and payment feeds.

The package turns two booking event logs (a GDS feed and a low-cost-carrier
feed), a payment gateway log and four lookups into a net-bookings fact, a
billed-versus-settled reconciliation, an orphaned-payments list and a set of
data-quality checks.  Every operator is a plain ``DataFrame -> DataFrame``
function so Catalyst can see, prune and push down the whole plan.

Sub-packages:

* ``sources``   - declared schemas, table loading, file scans, bronze storage
                  and raw delivered-line parsing.
* ``functions`` - ``Column -> Column`` helpers (instants, epochs, routes,
                  first itinerary leg, local time, money).
* ``operators`` - generic relational building blocks: latest state per key,
                  size-checked lookups, currency conversion, data checks.
* ``plans``     - the booking, payment, quality, profiling, ingestion and
                  incremental jobs composed from those operators.
* ``streaming`` - Structured Streaming versions of the stateful jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
