with started as (
    select payment_id, min(event_time) as started_at, coalesce(bool_or(payment_status = 'failed'), false) as failed
    from payment_events group by payment_id
), payer as (
    select s.payment_id, any_value(s.started_at) as started_at, any_value(s.failed) as failed, min(e.user_id) as user_id
    from started s join payment_events e on e.payment_id = s.payment_id and e.event_time = s.started_at
    group by s.payment_id
)
select payment_id, user_id, started_at,
    (select count(distinct e.payment_id) from payment_events e where e.user_id = p.user_id and e.event_time < p.started_at) as prior_payments,
    (select count(distinct e.event_id) from payment_events e
        where e.user_id = p.user_id and e.event_time < p.started_at and e.payment_status = 'failed') as prior_failures,
    (select count(distinct e.event_id) from payment_events e
        where e.user_id = p.user_id and e.event_time < p.started_at and e.payment_status = 'chargeback') as prior_chargebacks,
    (select count(distinct e.order_id) from order_events e where e.user_id = p.user_id and e.event_time < p.started_at) as prior_orders,
    (select count(distinct e.session_id) from activity_events e where e.user_id = p.user_id and e.event_time < p.started_at) as prior_sessions,
    (select cast(floor((epoch_us(p.started_at) - epoch_us(max(e.event_time))) / 1000000) as bigint) from activity_events e
        where e.user_id = p.user_id and e.event_time < p.started_at) as seconds_since_activity,
    failed
from payer p
