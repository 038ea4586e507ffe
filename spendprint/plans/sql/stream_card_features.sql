SELECT * FROM {{card_features_build}}
