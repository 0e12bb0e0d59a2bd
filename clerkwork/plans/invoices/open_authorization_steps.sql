SELECT * EXCLUDE (step, auth_steps), step.authorizer
FROM (SELECT *, unnest(auth_steps) AS step FROM supplier_invoices)
WHERE step.objstate = 'Unacknowledged'
