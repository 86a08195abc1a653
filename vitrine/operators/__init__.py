"""DataFrame jobs over the shop tables, grouped by business area."""
