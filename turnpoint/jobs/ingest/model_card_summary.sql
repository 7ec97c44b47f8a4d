-- The key figures of the readable model cards.
WITH cards AS (
    SELECT card_id, saved_at, if(json_valid(payload), payload, NULL) AS text FROM model_cards
), parsed AS (
    SELECT card_id, saved_at, from_json(text, '{
        "winner": "VARCHAR",
        "v3": {"auc": "DOUBLE", "f1": "DOUBLE"},
        "monthly": {"auc": "DOUBLE", "f1": "DOUBLE", "features": ["VARCHAR"],
            "fold_auc": "MAP(VARCHAR, DOUBLE)"},
        "retrained": {"fold_d_auc": "DOUBLE"}}') AS card
    FROM cards
    WHERE json_type(text) = 'OBJECT'
)
SELECT
    card_id,
    coalesce(card.winner, 'v3') AS winner,
    card.v3.auc AS v3_auc,
    card.monthly.auc AS monthly_auc,
    monthly_auc - v3_auc AS delta_auc,
    card.monthly.f1 - card.v3.f1 AS delta_f1,
    card.monthly.features AS features,
    card.monthly.fold_auc AS fold_auc,
    card.retrained.fold_d_auc AS retrained_auc,
    row_number() OVER (ORDER BY saved_at DESC, card_id DESC) = 1 AS is_current
FROM parsed
