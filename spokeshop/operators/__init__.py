"""DataFrame-to-DataFrame operators of the shop: reports, costing, rules, checks and changes."""
